-- uses: publish_sources
SELECT row_key AS file_source, rectype FROM publish_sources WHERE NOT ends_with(row_key, '_HIST')
