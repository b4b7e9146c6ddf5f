-- Bronze fields of each element in "elements": exact keys, strings as they are, other values as JSON (DuckDB).
SELECT
  json_extract_string(e, '$."document_number"') AS document_number,
  json_extract_string(e, '$."title"') AS title,
  json_extract_string(e, '$."abstract"') AS abstract,
  json_extract_string(e, '$."type"') AS regulation_type,
  CASE WHEN regexp_full_match(json_extract_string(e, '$."publication_date"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(json_extract_string(e, '$."publication_date"') AS DATE) END AS publication_date,
  CASE WHEN json_type(e, '$."agencies"') <> 'NULL' THEN json_extract(e, '$."agencies"')::VARCHAR END AS agencies_json,
  json_extract_string(e, '$."html_url"') AS html_url,
  json_extract_string(e, '$."pdf_url"') AS pdf_url,
  _ingested_at, _source_file, _result_pos
FROM elements
