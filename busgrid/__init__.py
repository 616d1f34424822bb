"""busgrid: Spark-native bus timetable analytics."""
