"""Analytics over vehicle counts from traffic-light sensors."""
