"""End-to-end jobs. Each public function takes ``(spark, data_dir)``, reads
the onboarding tables from ``data_dir`` and returns one result DataFrame."""
