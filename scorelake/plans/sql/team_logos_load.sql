SELECT id, 'https://logos.example.test/' || CAST(id AS VARCHAR) || '/primary/L/logo.svg' AS primary_logo_url,
       'https://logos.example.test/' || CAST(id AS VARCHAR) || '/secondary/L/logo.svg' AS secondary_logo_url,
       'https://logos.example.test/' || CAST(id AS VARCHAR) || '/alt/L/logo.svg' AS alt_logo_url
FROM (SELECT DISTINCT id FROM team_list)
