-- Each contact's address, shipping contact and that contact's address (one level).
SELECT c.id AS contact_id, c.fk_address AS address_id, c.fk_alternatecontact AS shipping_contact_id,
       s.fk_address AS shipping_address_id
FROM contacts c LEFT JOIN contacts s ON s.id = c.fk_alternatecontact
