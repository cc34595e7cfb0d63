SELECT id AS id_salarie, nom, prenom, bu, type_contrat, mode_deplacement,
       round(distance_bureau_km::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS distance_bureau_km,
       salaire_brut, eligible_prime, montant_prime AS montant_prime_euros, nb_activites_12m, eligible_jours_be,
       nb_jours_bienetre AS nb_jours_be, params_version,
       CASE mode_deplacement
           WHEN 'marche_running' THEN 'Marche / Running'
           WHEN 'velo_trottinette' THEN 'Vélo / Trottinette'
           WHEN 'transports_commun' THEN 'Transports en commun'
           WHEN 'vehicule' THEN 'Véhicule'
           ELSE mode_deplacement
       END AS mode_label
FROM ({{parts/staff_with_benefits}})
ORDER BY montant_prime DESC, nom NULLS LAST
