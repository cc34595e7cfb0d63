SELECT coalesce(trim(max(valeur) FILTER (cle = 'taux_prime')), '0.05')::DECIMAL(20, 12) AS taux_prime,
       coalesce(trim(max(valeur) FILTER (cle = 'seuil_marche_km')), '15')::DOUBLE AS seuil_marche_km,
       coalesce(trim(max(valeur) FILTER (cle = 'seuil_velo_km')), '25')::DOUBLE AS seuil_velo_km,
       coalesce(trim(max(valeur) FILTER (cle = 'min_activites_be')), '15')::INT AS min_activites_be,
       coalesce(trim(max(valeur) FILTER (cle = 'nb_jours_bienetre')), '5')::INT AS nb_jours_bienetre,
       coalesce(trim(max(valeur) FILTER (cle = 'fenetre_activites_j')), '365')::INT AS fenetre_activites_j,
       coalesce(max(valeur) FILTER (cle = 'params_version'), 'v1.0') AS params_version,
       max(valeur) FILTER (cle = 'adresse_bureau') AS adresse_bureau
FROM config
