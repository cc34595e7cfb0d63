SELECT bu, taux, nb_eligibles,
       round(payroll * taux, 2)::DECIMAL(22, 2) AS cout_simule,
       cout_actuel,
       (cout_simule - cout_actuel)::DECIMAL(22, 2) AS ecart
FROM (
    SELECT bu,
           (unnest(range(1, 21)) * 0.01)::DECIMAL(3, 2) AS taux,
           count(*) AS nb_eligibles,
           coalesce(sum(salaire_brut), 0)::DECIMAL(22, 2) AS payroll,
           sum(montant_prime)::DECIMAL(22, 2) AS cout_actuel
    FROM ({{parts/staff_with_benefits}})
    WHERE eligible_prime
    GROUP BY bu
)
