-- builds on: keyed_subscribers
-- Compares every unmatched text with every subscriber, which only small tables allow.
SELECT numero_instalacao_beneficiario, id_beneficiario, instalacao, levenshtein(u.core, s.core)::INT AS distance,
       reading_count
FROM (
    SELECT numero_instalacao_beneficiario, count(*) AS reading_count,
           ltrim(regexp_replace(numero_instalacao_beneficiario, '[^0-9]', '', 'g'), '0') AS core
    FROM readings ANTI JOIN keyed_subscribers ON instalacao = numero_instalacao_beneficiario
    GROUP BY numero_instalacao_beneficiario
) u
JOIN (SELECT *, ltrim(regexp_replace(instalacao, '[^0-9]', '', 'g'), '0') AS core FROM keyed_subscribers) s
  ON u.core <> '' AND s.core <> '' AND levenshtein(u.core, s.core) <= 1
