SELECT state, iso_code, region FROM state_lookup
