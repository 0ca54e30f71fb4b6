SELECT * FROM both_feeds
