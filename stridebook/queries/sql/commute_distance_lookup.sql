WITH wanted AS (
    SELECT id,
           mode_transport IN ('walking', 'bicycling') AS active,
           CASE WHEN active THEN sha256(
               lower(list_transform([adresse_domicile], {{parts/non_blank}})[1]) || '|'
               || lower(regexp_replace((SELECT adresse_bureau FROM ({{parts/parameters}})), {{parts/padding}}, '', 'g'))
               || '|' || mode_transport
           ) END AS adresse_hash
    FROM raw_rh
    JOIN ({{clean_modes}}) USING (id)
)
SELECT wanted.id,
       CASE
           WHEN NOT active THEN 'skipped'
           WHEN wanted.adresse_hash IS NULL THEN 'no_address'
           WHEN route_cache.id IS NULL THEN 'miss'
           ELSE 'hit'
       END AS cache_status,
       wanted.adresse_hash,
       distance_km AS distance_bureau_km,
       lat_origine AS coords_lat,
       lng_origine AS coords_lng
FROM wanted
LEFT JOIN route_cache ON route_cache.adresse_hash = wanted.adresse_hash
