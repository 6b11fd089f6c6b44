SELECT cp, total_dnis FROM contact_profile
