-- Every column but the hashed song_sk.
SELECT DISTINCT artist, song FROM listen_events
