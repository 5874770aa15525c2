-- Public profile columns of every user.
SELECT id, email, name, phone, role, created_at FROM users
