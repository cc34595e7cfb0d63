SELECT employee_id AS id, nom, prenom, dates.date_naissance, bu, dates.date_embauche, amounts.salaire_brut,
       type_contrat, amounts.nb_jours_cp, adresse_domicile, modes.mode_deplacement, sport_declare,
       coords_lat, coords_lng, distance_bureau_km,
       coalesce(distance_bureau_km <= CASE modes.mode_deplacement
           WHEN 'marche_running' THEN (SELECT seuil_marche_km FROM ({{parts/parameters}}))
           WHEN 'velo_trottinette' THEN (SELECT seuil_velo_km FROM ({{parts/parameters}}))
       END, false) AS eligible_prime
FROM ({{parts/latest_hr_rows}})
JOIN raw_rh USING (id)
JOIN ({{clean_dates}}) AS dates USING (id)
JOIN ({{clean_amounts}}) AS amounts USING (id)
JOIN ({{clean_modes}}) AS modes USING (id)
JOIN ({{commute_distance_lookup}}) USING (id)
LEFT JOIN ({{latest_declaration}}) USING (employee_id)
