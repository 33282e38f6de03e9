"""Default settings shared across plans."""

from fleetlens.operators.filters import Box

CITY_CENTRE = Box(lat_min=41.68, lat_max=41.72, lng_min=-36.23, lng_max=-36.17)
