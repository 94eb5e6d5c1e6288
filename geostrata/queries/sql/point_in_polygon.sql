SELECT event_id, latitude, longitude, feature_no, barrio, comuna FROM silver
