SELECT * REPLACE (taux_prime::DOUBLE AS taux_prime) FROM ({{parts/parameters}})
