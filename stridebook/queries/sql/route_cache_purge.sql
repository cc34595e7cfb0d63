SELECT mode_transport,
       count(*) AS nb_before,
       CASE WHEN mode_transport IN ('driving', 'transit') THEN 0 ELSE count(*) END AS nb_after,
       coalesce(mode_transport IN ('walking', 'bicycling'), false) AS expected
FROM route_cache
GROUP BY mode_transport
