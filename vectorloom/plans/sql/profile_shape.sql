SELECT id AS user_id, signup_app, first_device_type, country_destination AS label FROM user_profiles
