-- The first 20 person rows by id.
SELECT person_id, name, email, age, city, created_at FROM person ORDER BY person_id LIMIT 20
