SELECT vehicle_id, 'no_model_year' AS reason FROM vehicles WHERE model_year IS NULL
UNION SELECT vehicle_id, 'negative_age' FROM vehicles WHERE model_year > 2024
UNION SELECT vehicle_id, 'no_service_days' FROM vehicles
    WHERE model_year >= 2023 AND (first_registered IS NULL OR first_registered >= DATE '2024-01-01')
UNION SELECT vehicle_id, 'negative_distance' FROM vehicles WHERE distance_10km < 0
UNION SELECT vehicle_id, 'label_conflict' FROM vehicles WHERE upper(trim(ev_label, ' ')) = 'EL' AND fuel1 <> 3
UNION SELECT vehicle_id, 'unreadable_wltp' FROM vehicles
    WHERE NOT regexp_full_match(wh_per_km_wltp, ' *[+-]?[0-9]+([.][0-9]+)? *')
