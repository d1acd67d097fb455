SELECT client_id, arm FROM assigned
