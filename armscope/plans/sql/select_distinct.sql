SELECT DISTINCT client_id, arm, device FROM valid
