"""Column expressions shared by the jobs: text cleaning, number reading, dates, similarity."""
