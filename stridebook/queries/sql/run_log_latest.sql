SELECT id, (row_number() OVER (ORDER BY debut DESC NULLS LAST, id DESC))::INT AS rang, flow_name AS flow,
       etape, statut, debut, fin, duree_ms, nb_lignes, erreur
FROM flow_runs
ORDER BY rang
LIMIT 200
