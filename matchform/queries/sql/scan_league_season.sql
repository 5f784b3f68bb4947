-- uses: typed_results
SELECT * FROM typed_results WHERE league = 'OPEN-Regional Conference' AND season = '2022-2023'
