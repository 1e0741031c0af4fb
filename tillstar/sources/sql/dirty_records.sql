-- uses: split_lines
-- The unbroken records of the dirty feed.
SELECT * FROM split_lines WHERE feed = 'dirty' AND is_record AND texts IS NOT NULL
