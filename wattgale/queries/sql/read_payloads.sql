-- uses: parsed_documents
SELECT download_id, grid_id, source, document IS NOT NULL AS readable,
       CASE WHEN document IS NULL THEN NULL
            WHEN source = 'capacity' THEN len(document -> '$.fes.*[*]') + len(document -> '$.adequacy[*]')
            ELSE len(document -> '$.data[*]') END AS entries
FROM parsed_documents
