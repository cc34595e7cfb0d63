SELECT 'T' || quarter(date_debut) || ' ' || year(date_debut) AS trimestre,
       sport_type,
       count(*) AS nb_activites,
       count(*) FILTER (source = 'generator') AS nb_bulk,
       count(*) FILTER (source = 'manual') AS nb_manual,
       count(*) FILTER (coalesce(source, '') NOT IN ('generator', 'manual')) AS nb_other,
       count(DISTINCT employee_id) FILTER (source = 'manual') AS nb_manual_athletes,
       coalesce(string_agg(DISTINCT source, ',' ORDER BY source), '') AS sources,
       sum(distance_m::VARCHAR::DECIMAL(28, 6) * 1000)::VARCHAR::DOUBLE / 1e6 AS distance_km
FROM activities
GROUP BY trimestre, sport_type
