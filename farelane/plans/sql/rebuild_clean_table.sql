FROM delivered_trips
