SELECT * FROM ${newest_feed_corrections}
