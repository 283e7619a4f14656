"""Models trained with Spark on labelled sentences, articles and coverage history."""
