"""Sources: topic captures, Kafka topics and table exports."""
