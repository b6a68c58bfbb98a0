SELECT * EXCLUDE (stalk_root, notes) FROM specimens
