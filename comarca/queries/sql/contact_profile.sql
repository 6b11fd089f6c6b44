SELECT * FROM persons_by_answer(contact_log)
