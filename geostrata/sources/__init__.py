"""Input readers and table storage: Kafka, CSV, GeoJSON and the lake's tables."""
