FROM topic_trips
