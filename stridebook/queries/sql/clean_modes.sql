WITH spellings (answer, commute, transport) AS (
    VALUES ('marche/running', 'marche_running', 'walking'),
           ('marche/runing', 'marche_running', 'walking'),
           ('vélo/trottinette/autres', 'velo_trottinette', 'bicycling'),
           ('velo/trottinette/autres', 'velo_trottinette', 'bicycling'),
           ('transports en commun', 'transports_commun', 'transit'),
           ('véhicule thermique/électrique', 'vehicule', 'driving'),
           ('vehicule thermique/electrique', 'vehicule', 'driving')
)
SELECT id,
       commute AS mode_deplacement,
       coalesce(transport, 'driving') AS mode_transport,
       answers.answer IS NOT NULL AND commute IS NULL AS unrecognised
FROM (SELECT id, lower(list_transform([mode_deplacement], {{parts/non_blank}})[1]) AS answer FROM raw_rh) AS answers
LEFT JOIN spellings ON spellings.answer = answers.answer
