SELECT 'activities' AS table_name,
       count(*) AS nb_lignes,
       min(date_debut) AS premiere_activite,
       max(date_debut) AS derniere_activite,
       count(DISTINCT employee_id) AS nb_athletes,
       count(DISTINCT sport_type) AS nb_sports
FROM activities
HAVING count(*) > 0
