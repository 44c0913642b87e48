SELECT m.*, coalesce(state_code, 'UNKNOWN') AS state_code FROM master_records m LEFT JOIN zip_directory USING (zipcode)
