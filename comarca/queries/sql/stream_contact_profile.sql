SELECT * FROM contact_profile
