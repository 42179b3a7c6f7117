SELECT pass_type_id, name, description, base_price, accesses FROM pass_types
