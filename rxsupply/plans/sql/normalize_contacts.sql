SELECT * FROM shortage_contacts
