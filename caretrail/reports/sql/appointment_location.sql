SELECT appointment_id, scheduled_date, status, lead_time_days, address AS location_address, city,
    state, zip_code AS facility_zip, facility_type, hospital_name
FROM appointments JOIN clinic_location USING (location_id) JOIN hospital USING (hospital_id)
