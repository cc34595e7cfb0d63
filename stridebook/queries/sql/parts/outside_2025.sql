(date_debut < TIMESTAMP '2025-01-01' OR date_debut > TIMESTAMP '2025-12-31 23:59:59')
