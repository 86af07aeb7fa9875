SELECT id, name FROM merchants WHERE is_active = true AND is_deleted = false
