"""The ETL pipeline that loads raw files and the customer extract through staging into the serving tables."""
