SELECT impid, label, CASE WHEN label = false THEN 1.0 ELSE 0.0 END::DOUBLE AS label_code
FROM impression_log
