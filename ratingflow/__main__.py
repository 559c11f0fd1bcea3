from ratingflow.cli import main

main()
