-- The feature rows without a null number.
SELECT *
FROM {build_feature_sets}
WHERE COLUMNS(* EXCLUDE (wm_feature, wd_feature)) IS NOT NULL
