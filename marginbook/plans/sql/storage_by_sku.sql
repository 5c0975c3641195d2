SELECT * REPLACE (storage::DOUBLE AS storage) FROM {{daily_storage}}
