WITH counts (regle, table_cible, severite, nb_echecs) AS (
    SELECT replace(regle, '_etl', ''), table_cible, severite, nb_echecs
    FROM ({{quality_rules_run}}) WHERE regle <> 'salaire_plausible'
    UNION ALL
    SELECT 'salaire_plausible', 'employees', 'WARNING', count(*)
    FROM employees WHERE salaire_brut NOT BETWEEN 1 AND 500000
    UNION ALL
    SELECT 'gold_non_vide', 'benefits', 'BLOQUANT', 0
    UNION ALL
    SELECT 'prime_coherence_gold', 'benefits', 'BLOQUANT', count(*)
    FROM ({{gold_benefits}}) WHERE eligible_prime AND montant_prime <= 0
), verdicts AS (
    SELECT *, CASE WHEN regle = 'gold_non_vide' THEN EXISTS (FROM employees) ELSE nb_echecs = 0 END AS resultat
    FROM counts
)
SELECT *,
       CASE
           WHEN resultat THEN 'Tous les contrôles passés.'
           WHEN regle = 'gold_non_vide' THEN '[BLOQUANT] Valeur mesurée : 0 (règle « gold_non_vide »).'
           ELSE format('[{}] {} ligne(s) en échec sur la règle « {} ».', severite, nb_echecs, regle)
       END AS detail
FROM verdicts
