SELECT DISTINCT ON (parameter_name, limit_type, averaging_period, valid_from) *
FROM limit_rules
