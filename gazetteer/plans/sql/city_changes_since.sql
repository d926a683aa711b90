SELECT c.*, f.first_received > TIMESTAMPTZ '2026-06-01 00:00:00+00' AS is_new
FROM current_city c JOIN (SELECT id, min(received_at) AS first_received FROM city GROUP BY id) f
  ON f.id = c.id
WHERE c.received_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'
