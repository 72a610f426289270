SELECT row_number() OVER (ORDER BY count(*) DESC, location)::INT AS place, location, count(*) AS job_count
FROM ${city_postings} GROUP BY location QUALIFY place <= 10
