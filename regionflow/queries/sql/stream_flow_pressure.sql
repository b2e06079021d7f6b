-- Once both streams are read to their end, the live table is the flow table of the archives.
SELECT * FROM (${build_flows})
