"""reelhouse: a Spark-native warehouse and analytics library for movie
catalogue, rating and tag deliveries."""
