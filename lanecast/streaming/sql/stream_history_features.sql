SELECT * FROM {gap_aware_history}
