"""Model training, evaluation, registration and scoring with Spark MLlib."""
