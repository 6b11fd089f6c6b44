SELECT * FROM persons_by_answer(repaired_contacts)
