-- Metres from (lat, lng) to (other_lat, other_lng).
2 * 6371000 * asin(sqrt(
    pow(sin(radians(other_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(other_lat)) * pow(sin(radians(other_lng - lng) / 2), 2)))
