-- Every column but the hashed location_sk.
SELECT DISTINCT city, zip, state, lon, lat FROM page_view_events
