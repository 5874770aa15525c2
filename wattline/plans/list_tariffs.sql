-- All tariffs by name (NULL last), then id.
SELECT id, name, currency, row_number() OVER (ORDER BY name ASC NULLS LAST, id)::INT AS position FROM tariffs
