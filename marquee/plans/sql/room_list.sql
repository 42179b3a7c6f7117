SELECT room_id, room_name, venue_name, capacity FROM rooms
