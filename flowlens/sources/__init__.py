"""Sources and sinks: Parquet flow tables, CSV export folders, the feature
topic (Kafka or a folder of record files) and saved models."""
