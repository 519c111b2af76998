SELECT DISTINCT field_name, event_id, string_value, int_value, float_value FROM requested_fields
